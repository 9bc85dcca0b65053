"""Streaming jobs that incrementally update tables as files arrive in a folder.

Each job checkpoints under its output folder. By default it processes all available files and stops,
and the next call resumes from the checkpoint. With ``every``, it keeps running at that interval.

Claims and sales can arrive months late and must still be counted, so no job sets a watermark.
"""
