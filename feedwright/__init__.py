"""Feedwright loads delivered files into typed, validated Spark tables, driven by table and column definitions."""

from feedwright.readers import (
    cast_columns,
    read_delimited,
    read_fixed_width,
    read_mainframe,
    read_records,
    read_xml_lines,
)
from feedwright.site import Site
from feedwright.sources.copybook import Layout
from feedwright.sources.mainframe import BinaryFiles
from feedwright.sources.text_files import FolderZone

__all__ = [
    "BinaryFiles",
    "FolderZone",
    "Layout",
    "Site",
    "cast_columns",
    "read_delimited",
    "read_fixed_width",
    "read_mainframe",
    "read_records",
    "read_xml_lines",
]
