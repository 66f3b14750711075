"""Structured Streaming jobs over the change feeds and the landing zone.

Each job stores its checkpoint and tables in ``output_dir`` and resumes when rerun with the same directory.
By default it processes all available files, stops, and returns the stored result. Set ``every`` to a
trigger interval, such as ``"5 minutes"``, to keep the job running and polling for new files.

Late messages are never dropped, so there are no watermarks and state grows with the number of keys.
"""
