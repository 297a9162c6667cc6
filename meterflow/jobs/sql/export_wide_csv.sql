SELECT *
FROM (
    SELECT trading_month, site_code, gen_code, fuel_type, tech_code, trading_date,
        'tp' || trading_period AS column_name, generation_kwh
    FROM facts
)
PIVOT (max(generation_kwh) FOR column_name IN (
    'tp1', 'tp2', 'tp3', 'tp4', 'tp5', 'tp6', 'tp7', 'tp8', 'tp9', 'tp10', 'tp11', 'tp12', 'tp13',
    'tp14', 'tp15', 'tp16', 'tp17', 'tp18', 'tp19', 'tp20', 'tp21', 'tp22', 'tp23', 'tp24', 'tp25',
    'tp26', 'tp27', 'tp28', 'tp29', 'tp30', 'tp31', 'tp32', 'tp33', 'tp34', 'tp35', 'tp36', 'tp37',
    'tp38', 'tp39', 'tp40', 'tp41', 'tp42', 'tp43', 'tp44', 'tp45', 'tp46', 'tp47', 'tp48', 'tp49',
    'tp50'
))
