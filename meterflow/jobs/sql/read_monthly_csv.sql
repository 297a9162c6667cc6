SELECT file_name, site_code, poc_code, nwk_code, gen_code, fuel_code, tech_code,
    date_text AS trading_date,
    cells[1] AS tp1, cells[2] AS tp2, cells[3] AS tp3, cells[4] AS tp4, cells[5] AS tp5,
    cells[6] AS tp6, cells[7] AS tp7, cells[8] AS tp8, cells[9] AS tp9, cells[10] AS tp10,
    cells[11] AS tp11, cells[12] AS tp12, cells[13] AS tp13, cells[14] AS tp14, cells[15] AS tp15,
    cells[16] AS tp16, cells[17] AS tp17, cells[18] AS tp18, cells[19] AS tp19, cells[20] AS tp20,
    cells[21] AS tp21, cells[22] AS tp22, cells[23] AS tp23, cells[24] AS tp24, cells[25] AS tp25,
    cells[26] AS tp26, cells[27] AS tp27, cells[28] AS tp28, cells[29] AS tp29, cells[30] AS tp30,
    cells[31] AS tp31, cells[32] AS tp32, cells[33] AS tp33, cells[34] AS tp34, cells[35] AS tp35,
    cells[36] AS tp36, cells[37] AS tp37, cells[38] AS tp38, cells[39] AS tp39, cells[40] AS tp40,
    cells[41] AS tp41, cells[42] AS tp42, cells[43] AS tp43, cells[44] AS tp44, cells[45] AS tp45,
    cells[46] AS tp46, cells[47] AS tp47, cells[48] AS tp48, cells[49] AS tp49, cells[50] AS tp50
FROM csv_rows
WHERE version_no = 1 AND first_bad_period IS NULL
