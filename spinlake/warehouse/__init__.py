"""The warehouse layers: staging views over the lake, marts built on those views, and dashboard queries."""
