"""Spark-native spatial jobs: find the building footprints that touch census blocks holding a school."""
