"""DuckDB SQL equivalents of the pricing streams' output for a backlog."""

from curbflow.plans.inputs_sql import RIDE_MESSAGES, with_event_time
from curbflow.plans.pricing_sql import window_prices

_WATERMARK = f"(SELECT max(event_time) - INTERVAL 30 SECONDS FROM {with_event_time(RIDE_MESSAGES)})"

CURRENT_PRICES = window_prices(with_event_time(RIDE_MESSAGES))

FINAL_PRICES = f"SELECT * FROM ({CURRENT_PRICES}) WHERE window_end <= {_WATERMARK}"

PRICE_ALERTS = f"""
    WITH prices AS ({CURRENT_PRICES})
    SELECT *, if(surge_multiplier > previous_multiplier, 'up', 'down') AS direction FROM (
        SELECT coalesce(this.window_start, earlier.window_end) AS window_start,
            coalesce(this.ride_count, 0) AS ride_count,
            coalesce(earlier.surge_multiplier, 1) AS previous_multiplier,
            coalesce(this.surge_multiplier, 1) AS surge_multiplier
        FROM prices AS this FULL JOIN prices AS earlier ON earlier.window_end = this.window_start
    )
    WHERE surge_multiplier <> previous_multiplier AND window_start + INTERVAL 2 MINUTES <= {_WATERMARK}"""
