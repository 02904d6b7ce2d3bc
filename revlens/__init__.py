"""revlens: Spark jobs for analysing product comments at scale.

Clean and profile crawled comments, count sentiment per product and category,
rank the most engaged comments, extract keywords, build training sets, train
and apply a four-class sentiment classifier, evaluate it and tune its decision
threshold, and keep results current as new comments and labels arrive.
"""

__version__ = "0.1.0"
