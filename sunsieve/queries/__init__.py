"""Ready-made questions and jobs, each a function of a session and a folder of tables.

The folder is an export or a warehouse, and is never changed: a query that stores anything works
on a scratch warehouse in the shared folder. ``sql/`` states in plain SQL what each one returns.
"""
