"""textlens: explainable tweet sentiment classification on Spark.

Clean and label a corpus of tweets, build TF-IDF features, train and compare
logistic regression and random forest classifiers, and explain which words
drive each prediction, with every step that grows with the data running as
Spark DataFrame operations.
"""

__version__ = "0.1.0"
