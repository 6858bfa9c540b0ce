"""flatwatch: listing-alert data jobs on Spark.

Captured portal pages become typed listings; listings are cleaned,
deduplicated across portals and matched to customers' saved searches
(trackers); matches become e-mail digests and a sent ledger.  Reports and
data-quality checks run over the same tables.
"""
