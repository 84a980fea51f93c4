"""Structured Streaming jobs over LibSVM lines as they land.

``lines`` validates, scores and tracks the loss per landing day;
``training`` updates a model once per arriving micro-batch.
"""
