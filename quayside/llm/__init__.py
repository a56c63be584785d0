"""Preparation of text for language-model training.

Every operator takes and returns DataFrames. Beside the operators, each module
has a job of ``(spark, base_dir)`` that runs its operator over a whole table.
"""
