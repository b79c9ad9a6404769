"""Probability-of-payment modelling on Spark ML.

Feature building, a seeded stratified split and folds, three preprocessing
encoders that save with the model, three candidate classifiers, fold-wise
comparison by exact AUC, refitting, scoring and the account-history ablation.
"""
