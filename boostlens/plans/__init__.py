"""The models: staging, intermediate and mart DataFrames, reports and the nightly build."""
