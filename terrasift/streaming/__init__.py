"""Structured Streaming: tile admission from directory listings and the incremental building layer."""
