"""Small models fitted with distributed aggregations.

Models are stored as tables in the lake's `models` layer, so they are versioned like any other data and new rows
can be scored without retraining. Every module provides `fit` and a function that applies the stored model.
"""
