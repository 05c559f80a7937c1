"""Preparing text and vector tables as training data for language models.

Each module holds one job; ``queries`` applies the jobs to the tables of a folder. Functions
that run in Python workers are shipped by value, so executors need numpy, pyarrow and (for
token files) tokenizers, but no installed copy of this package.
"""

from vellum.session import ship_by_value

ship_by_value(__name__)
