"""Jobs that audit downloaded files, inspect their headers and load them into typed tables.

They read the ``landed_files`` table, which archives whole files, or a ``landing_dir`` laid out as ``<feed>/<file>``.
"""
