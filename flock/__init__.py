"""flock: social-post text analytics on Spark.

Posts arrive as raw tables or topic dumps; flock types and deduplicates them,
routes them to tracked search terms, cleans and annotates their text, scores
sentiment and finds topics.  Every public function builds a lazy DataFrame
plan (or runs one write job) so the work stays on the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
