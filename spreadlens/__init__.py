"""spreadlens: Spark DataFrame analytics for how posts linked to reliable and
unreliable sources spread through a social network.

Posts arrive already labelled with the kind of site they link to
(``type_page``).  The library scores each account's leaning, picks out
likely origin accounts, flags accounts that reuse hashtags and mentions in a
bot-like way, finds communities of accounts that share hashtags or mentions,
and exports chart-ready tables.  Every operator is a plain
``DataFrame -> DataFrame`` function; nothing collects rows on the driver.
"""

__version__ = "0.1.0"
