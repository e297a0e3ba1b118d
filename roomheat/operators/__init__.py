"""DataFrame-to-DataFrame operators.

They read no paths and write no files of their own; the only storage they
touch is Spark's checkpoint folder, for intermediates used more than once
(title keys, distinct heat values). Only k-means and the models bring bounded
summaries (histogram buckets, validation scores) back to the driver.
"""
