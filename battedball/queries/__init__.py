"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables declared in ``battedball.sources.tables``. Queries publish to a
scratch workspace; call the job in ``battedball.plans`` directly to choose the output directory.
"""
