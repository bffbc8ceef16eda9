"""Whole-batch plans: the memoised build graph, batch runs, restarts, persistent tables and export."""
