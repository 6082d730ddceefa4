"""The jobs of the susceptibility study, one function per result table.

Every job takes the Spark session and the folder holding the input tables
(``site_surveys``, ``map_tiles``, ``map_cells``, ``districts``,
``scenarios``) and returns a DataFrame.  Jobs that store a table write it
under :func:`riskframe.storage.table_path` and return the stored rows.
"""
