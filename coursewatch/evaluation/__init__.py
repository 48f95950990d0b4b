"""Evaluation metrics for binary classifiers.

Metrics take *scored* rows, with a ``label`` of 0 or 1 and a ``score``, and return results grouped
by the ``by`` columns (``model`` by default). Validate external data with
:func:`coursewatch.evaluation.scores.filter_valid_scores` first.
"""
