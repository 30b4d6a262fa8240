"""Label literals shown to the shop's staff, and the thresholds that pick them.

The Spanish texts are data: reports and documents must show exactly these
values, so they live together here.
"""

# Daily financial status by the sign of net: profit, break-even, loss.
STATUS_PROFIT = "Ganancia"
STATUS_BREAK_EVEN = "Equilibrio"
STATUS_LOSS = "Pérdida"

# Product performance over the ranking window: unsold, low, medium, high.
PERFORMANCE_NONE = "Sin ventas"
PERFORMANCE_LOW = "Bajo"
PERFORMANCE_MEDIUM = "Medio"
PERFORMANCE_HIGH = "Alto"
PERFORMANCE_LOW_BELOW = 10      # units < 10 -> low
PERFORMANCE_MEDIUM_BELOW = 50   # units < 50 -> medium, else high

# Opening-hours period of an hour of the day (the café opens 06:00-12:00).
PERIOD_EARLY_MORNING = "Mañana Temprano"   # hours 6-8
PERIOD_MID_MORNING = "Media Mañana"        # hours 9-10
PERIOD_BEFORE_CLOSE = "Antes de Cierre"    # hours 11-12
PERIOD_OFF_HOURS = "Fuera de Horario"      # every other hour

# Product classes by units sold in the trends window, with their lower bounds.
CLASS_STAR = "Producto Estrella"       # units >= 20
CLASS_POPULAR = "Producto Popular"     # units >= 10
CLASS_REGULAR = "Producto Regular"     # units >= 5
CLASS_SLOW = "Producto Lento"          # units > 0
CLASS_UNSOLD = "Sin Ventas"            # no units
CLASS_STAR_MIN = 20
CLASS_POPULAR_MIN = 10
CLASS_REGULAR_MIN = 5

# Trend of a metric between two periods, by percentage change.
TREND_STRONG_GROWTH = "Crecimiento fuerte"      # > 10
TREND_MODERATE_GROWTH = "Crecimiento moderado"  # > 0
TREND_STABLE = "Estable"                        # = 0
TREND_MODERATE_DECLINE = "Declive moderado"     # > -10
TREND_STRONG_DECLINE = "Declive fuerte"         # <= -10
TREND_STRONG_PCT = 10

# Row labels of the store overview.
COUNT_PRODUCTS = "productos"
COUNT_EXPENSES = "gastos"
COUNT_SALES = "ventas"

# Opening hours, local time: [OPEN_HOUR, CLOSE_HOUR).
OPEN_HOUR = 6
CLOSE_HOUR = 12

# Business rules of the tables.
MAX_QUANTITY = 100
MAX_SALE_TOTAL = 500_000
MIN_PRODUCT_PRICE = 1_000
MAX_PRODUCT_PRICE = 50_000
MAX_EXPENSE_AMOUNT = 1_000_000
MAX_CONCEPT_LENGTH = 200
DEFAULT_CATEGORY = "General"
DAILY_REVENUE_TARGET = 50_000

# Spanish month names for published documents, January first.
MONTH_NAMES_ES = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]
