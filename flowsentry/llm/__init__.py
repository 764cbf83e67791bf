"""Text corpus preprocessing for language-model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``; some operators also read
its ``source``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- duplicate rows are processed once per occurrence, and empty input gives an empty result;
- other columns are ignored or passed through, and are overwritten by outputs of the same name.

Multi-pass operators execute eagerly. They materialise their intermediate tables under
``spark.checkpoint.dir``, so losing an executor only requires recomputing the current step.
"""
