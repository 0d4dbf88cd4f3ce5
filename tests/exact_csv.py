"""Reference implementation of CSV loading, based on Python's ``csv`` module."""

import csv
import io
import re

import pyarrow.parquet as pq

csv.field_size_limit(10**8)
