"""barhouse: a Spark warehouse for intraday price bars.

Raw quote payloads land as JSON; the raw layer keeps the latest version of every
(symbol, bar time); the core layer holds a symbol dimension and typed bar facts;
the marts summarise each symbol-day and the change between a symbol's last two
observed days.  Every transform is a DataFrame function, so Catalyst plans the
work and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
