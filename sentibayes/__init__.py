"""sentibayes: a two-class multinomial Naive Bayes text classifier built on Spark DataFrames.

The library reads labelled review lines (``<review>@@@@<label>``), tokenizes them, counts
tokens per class, trains a unigram Naive Bayes model with add-one smoothing, saves and
loads counts and models as ``token;json`` text lines, and scores whole tables of reviews.
Every step is a DataFrame transformation made of Spark's built-in expressions.
"""

__version__ = "0.1.0"
