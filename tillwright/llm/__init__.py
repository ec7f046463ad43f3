"""Text corpus preprocessing for language model training.

Unless documented otherwise, every operator takes a DataFrame with `doc_id` and `text` and returns it with extra
columns. Input columns pass through unchanged, except that an output column overwrites one with the same name.
Null text is treated as an empty string, and empty input produces an empty result with the usual schema.
"""
