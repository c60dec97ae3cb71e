"""Restartable end-to-end jobs that read the tables in ``data_dir`` and write under ``output_dir``.

If ``output_dir`` is omitted, a job performs a trial run that writes to a scratch directory.
"""
