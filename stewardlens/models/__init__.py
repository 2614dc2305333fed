"""Statistical and machine learning models. Feature engineering, training and scoring run on Spark.

Only coefficients and cluster centroids are collected to the driver. Models that need training are fitted eagerly.
"""
