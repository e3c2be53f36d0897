"""Whole jobs and named queries built from the operators.

Every query function takes ``(spark, data_dir)``, reads the tables it needs
from that folder and returns a lazy DataFrame; jobs that must write (the
command-line style neighbourhood and factorisation jobs, the streaming
ingest) write under the session's checkpoint folder and return what they
wrote.
"""
