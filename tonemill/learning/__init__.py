"""Training, tuning and evaluation of text classifiers with MLlib."""
