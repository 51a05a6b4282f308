"""Predefined jobs that run on a folder of input tables.

Every public function of the topic modules takes ``(spark, data_dir)`` and returns a DataFrame.
Jobs that write tables use a new folder under the session's shared scratch folder.
"""
