"""The digit classifier: a NumPy network evaluated inside Spark tasks, trained data-parallel."""
