"""Structured Streaming jobs that process new files as they are added to the input tables.

Each job takes a session and the input folder, processes all available data, and returns its result table. When rerun
with the same ``out_dir``, it resumes from its checkpoint. Plant data arrives late and corrections carry old event
times, so the jobs use no watermarks: state is stored in keyed tables, and results do not depend on arrival order.
"""
