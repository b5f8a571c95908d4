"""Batch entry points: each job reads its input paths, writes its output and returns the stored rows."""
