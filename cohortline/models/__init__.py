"""Early pregnancy loss classifiers, with experiments for feature selection and model comparison."""
