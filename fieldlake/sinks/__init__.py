"""Writers for the warehouse and the lake. They append new versions and never delete data."""
