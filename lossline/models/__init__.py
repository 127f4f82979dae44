"""Fraud models. Tasks reduce each partition to small aggregates, and only parameters are collected to the driver."""
