"""metafold: session-metadata analytics on Spark.

Network, log and endpoint session metadata arrives as one record per value,
grouped into sessions by a group id.  metafold filters whole sessions, folds
them into wide or map-shaped rows, counts the values of any key, and looks up
every record of the sessions that match, all as composable DataFrame
operations.  It also decodes the session store's JSON responses and fetches
new ones from executors.
"""

__version__ = "0.1.0"
