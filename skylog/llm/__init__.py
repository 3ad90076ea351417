"""Operators for preparing language-model training data at cluster scale.

Each module holds one operator with its own general interface; ``jobs`` applies them to
stored tables. Intermediate tables go to new folders under the session's shared folder
(``spark.checkpoint.dir``), so a lost executor never costs more than a rerun task.
"""
