"""Structured Streaming versions of the incremental queries.

Each ``start_*`` function takes a streaming DataFrame and an output folder,
starts one or more streaming queries whose progress and state live in
checkpoint folders under that output folder, and returns the started
queries. Restarting with the same folder resumes from the last committed
micro-batch, so rows are neither lost nor counted twice. Each ``*_result``
function reads the current published result as a batch DataFrame.
"""
