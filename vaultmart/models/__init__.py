"""Models trained on trade lines (see ``vaultmart.marts.trade``).

Predictive models take ``holdout_days``: the training data ends that many days before the latest
sale, and the remaining days form the test set. With 0, the model predicts future dates.
"""
