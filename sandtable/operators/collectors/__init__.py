"""Operators for the collectors' live feed and the CSV logs written by senders and collectors."""
