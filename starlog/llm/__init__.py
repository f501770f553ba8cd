"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and works on whole texts.  Frequent keys are
pre-aggregated or split before they are shuffled wherever an operator can do so; its
docstring says what the longest texts and the largest groups cost.
"""
