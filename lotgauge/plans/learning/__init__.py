"""Models trained on historical sales to correct the AI estimate, add prediction intervals or flag likely errors.

Sales before the cutoff date form the training set and the rest form the test set. The cutoff defaults to the start
of the trailing three months.
"""
