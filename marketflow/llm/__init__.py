"""Operators that turn web pages and documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and Arrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
