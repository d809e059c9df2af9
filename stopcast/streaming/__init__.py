"""Structured Streaming jobs that incrementally update an output table from a growing source.

Each call processes all available input and returns the output table. Calling it again with the
same ``output_dir`` resumes from the checkpoint, even after an interruption. No job sets a
watermark: late rows are always processed, so results do not depend on batching or arrival order.
"""
