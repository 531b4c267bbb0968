"""Jobs: functions of ``(spark, folder, **params)`` that read the stored tables under
``folder``, run operators and, where the job stores state, write new table versions
below the session's work folder. Each returns a DataFrame of its result.
"""
