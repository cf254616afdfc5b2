"""Table readers, the warehouse folder layout and stream sources."""
