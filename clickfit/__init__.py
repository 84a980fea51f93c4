"""Sparse logistic regression for click logs on Spark DataFrames.

The library loads LibSVM text, scores rows, computes log loss and L2
gradients as distributed jobs, draws repeatable mini-batches and fits
models by gradient descent, momentum or Adam.  Every function that grows
with the data runs on executors; the driver only holds the model, whose
size is bounded by the number of distinct features and checked before it
is collected or broadcast.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
