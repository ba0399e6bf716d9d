"""Business views, reports and analyses, implemented as DataFrame transformations."""
