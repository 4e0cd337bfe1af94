"""Readers and writers for delivered files, stored tables and the datasets passed between jobs."""
