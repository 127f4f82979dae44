"""Spark ML stages for features, encoding and class weights, so a complete model is a single ``PipelineModel``."""
