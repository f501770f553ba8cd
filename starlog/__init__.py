"""starlog: rating analytics on Spark.

Reads a rating log and a film catalogue (or their raw text and zip deliveries),
builds a clean fact table, explores it (profiles, rankings, histograms, smoothed
trends), makes repeatable stratified splits, and fits, tunes and evaluates a
regularised additive model of the form

    stars ~ mu + b_film + b_user + b_genres + b_year + b_week

All work is expressed as DataFrame operations, so it runs unchanged from a
laptop session to a large cluster.
"""

__version__ = "0.1.0"
