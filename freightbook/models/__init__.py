"""Models trained on the fact table to validate carrier billing data and impute missing values."""

# Hold out whole batches so that no file has lines in both the training and test sets.
IS_HELD_OUT = "coalesce(controlno % 5 = 0, true)"
