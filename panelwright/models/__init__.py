"""Regression models fitted by distributed aggregation.

Rows are aggregated into weighted cells (:mod:`cells`) and cached as numeric blocks (:mod:`blocks`).
One pass over the blocks computes a model's gradient and information matrix (:mod:`likelihood`), and
a few Newton iterations (:mod:`newton`) fit the model. Executors return only sums whose size depends
on the number of parameters, never on the number of rows.

Spark ML is not used because it has no negative binomial model, doesn't detect separation (a logit
with no finite solution), and can't handle a fixed effect for every country.
"""

import sys

from pyspark import cloudpickle

# Pickle the few task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
