"""Analytics on the history table and the daily mart, implemented as DataFrame transformations.

Parameters named ``history`` take raw history rows; parameters named ``daily`` take the daily mart.
"""
