"""Fraud classifiers: features, the train/test split, scaling, class weights and fitting."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need cardlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
