"""Jobs and reports over a folder of stored tables.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame; jobs that store results also write them to the versioned store under
the session's shared folder and return what they wrote.
"""
