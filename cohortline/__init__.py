"""Pregnancy-loss cohorts and risk models from yearly health questionnaires, on Apache Spark."""

__version__ = "0.1.0"
