"""Data sources and sinks: topics, CSV deliveries, stores and progress files.

Output from earlier runs is never deleted. New data is staged in a hidden directory and committed
with a single rename, so locations must be on a file system with atomic renames, such as HDFS.
"""
