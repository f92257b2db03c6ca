"""Graph algorithms on the network of transfers between accounts.

They iterate over joins and aggregations, saving each iteration's state to the shared checkpoint directory. No step
collects an account's neighbours into one row or window partition, so a high-degree node only adds more rows.
"""
