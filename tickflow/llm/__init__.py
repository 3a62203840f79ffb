"""Text corpus preprocessing for language model training. See README.md in this folder for details of each operator.

Document operators expect the columns ``doc_id`` and ``text``. Null text is treated as an empty string. Columns added
by an operator replace any input columns with the same names.
"""
