"""Batch jobs that run against a warehouse.

Functions that take a `Transaction` are steps that other jobs and streams can compose. Functions that
take a `Warehouse` are complete jobs and commit their own results.
"""
