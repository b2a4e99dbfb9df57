"""Labels, patterns and word lists for job listings. In each rule list, the first match wins."""

UNKNOWN = "未知"
NEGOTIABLE = "面议"
CATEGORY_FIELDS = ("city", "work_year", "education", "com_type", "com_size")

# Education level patterns, matched against the title and tags of a structured card.
EDUCATION_IN_TAGS = (
    ("博士", "博士"),
    ("硕士", "硕士"),
    ("本科", "本科"),
    ("大专", "大专|中专|中技"),
    ("高中", "高中"),
    ("学历不限", "学历不限"),
)

# Rules that normalize raw values from line-based cards to standard labels.
STANDARD_LABELS = {
    "education": (
        ("博士", "博士"),
        ("硕士", "硕士"),
        ("本科", "本科"),
        ("大专", "大专"),
        ("高中", "高中|中专"),
        ("学历不限", "不限"),
    ),
    "work_year": (
        ("应届", "应届|在校|实习|管培|培训生|校招|1年以下|1年以内|无需经验|无经验"),
        ("1-3年", "1-3 ?年"),
        ("3-5年", "3-5 ?年"),
        ("5-10年", "5-10 ?年"),
        ("10年以上", "10年|十年以上"),
        ("经验不限", "不限"),
    ),
    "com_size": (
        ("10000人以上", "10000人以上|万人以上"),
        ("1000-9999人", "1000-9999人|1000-10000人"),
        ("500-999人", "500-999人|500-1000人"),
        ("100-499人", "100-499人|100-500人"),
        ("50-99人", "50-99人|50-100人"),
        ("20-99人", "20-99人|20-100人"),
        ("20人以下", "20人以下|1-20人|少于20人"),
        ("1000-9999人", "上市"),
    ),
}

# Industry patterns, matched against a card's industry line.
INDUSTRY_BY_KEYWORD = (
    (
        "互联网",
        "互联网|电商|网络科技|软件|IT|计算机|在线|游戏|社交|移动|云|大数据|智能(?s:.*)科技",
    ),
    ("医疗/医药", "医疗|医药|制药|生物|医院|健康"),
    ("金融", "金融|银行|证券|保险|基金|投资|信托|支付"),
    ("教育/科研", "教育|培训|院校|学术"),
    ("半导体/电子", "半导体|芯片|电子|通信|运营商"),
    ("房地产/建筑", "房地产|建筑|物业|装修|家居|建材"),
    ("能源/环保", "汽车|新能源|能源|电力|环保"),
    ("制造业", "制造|机械|自动化|设备|仪器|工业"),
    ("商贸/零售", "零售|贸易|批发|进出口|百货|消费品|快消"),
    ("文化传媒", "广告|传媒|文化|娱乐|影视|出版|媒体|设计"),
    ("咨询/服务", "咨询|服务|外包|人力资源|法律"),
    ("物流/交通", "物流|运输|快递|交通|航空"),
    ("旅游/酒店", "餐饮|酒店|旅游|休闲"),
    ("科研/事业单位", "政府|事业|公共|科研"),
    ("互联网", "科技|数据|信息"),
)

# Industry patterns for company names: the short list that repairs use by default.
INDUSTRY_BY_UNAMBIGUOUS_NAME = (
    ("人工智能", "人工智能|AI|算法"),
    ("半导体/电子", "半导体|芯片|微电子"),
    ("互联网", "软件|网络科技"),
    ("金融", "银行|保险|证券"),
    ("医疗/医药", "医|生物"),
    ("制造业", "制造|机械"),
    ("互联网", "科技|数据"),
)

# Industry patterns for company names: the full list, ending in a broad fallback.
INDUSTRY_BY_NAME = (
    ("人工智能", "人工智能|AI|深度学习|机器学习|NLP|计算机视觉|大模型|算法"),
    (
        "半导体/电子",
        "半导体|芯片|集成电路|微电子|电子股份|电子集团|电子有限|电子（|恩斯迈",
    ),
    (
        "互联网",
        "互联网|网络科技|网络技术|信息技术|信息科技|科技信息|软件|大数据|数字|云计算|数据科技|数智|智联|"
        "在线|平台|电商|游戏|直播|移动|科技有限|科技股份|科技集团|科技（|数据股份|数据产业|信息产业|数科",
    ),
    ("通信/电子", "通信|电信|移动|联通|广电|5G|通讯"),
    ("金融", "银行|金融|保险|证券|基金|投资|信托|资管|支付|理财|期货|金服|融租|担保"),
    ("医疗/医药", "医药|制药|生物|医疗|健康|基因|药|医|生命科学"),
    ("汽车/新能源", "汽车|新能源|锂电|电池|充电|电动车|自动驾驶|车联"),
    ("教育/培训", "教育|培训|学校|大学|学院|留学|在线教育|教辅"),
    (
        "咨询/服务",
        "咨询|顾问|咨询管理|管理咨询|信息咨询|猎头|人力|HR|招聘|人才服务|人力资源",
    ),
    (
        "房地产/建筑",
        "房地产|地产|置业|物业|房产|建筑|装饰|工程|施工|设计院|建设集团|城建",
    ),
    (
        "商贸/零售",
        "零售|贸易|进出口|外贸|商贸|百货|超市|便利|连锁|餐饮|食品|饮料|电商平台",
    ),
    ("制造业", "制造|工厂|生产|机械|设备|仪器|自动化|电气|精密|加工"),
    ("物流/运输", "物流|快递|运输|航空|海运|供应链|仓储|配送|货运"),
    ("传媒/文化", "传媒|广告|媒体|文化|影视|娱乐|出版|动漫|设计|创意|品牌|公关|营销"),
    ("能源/化工", "能源|电力|石油|石化|燃气|煤炭|矿产|水利"),
    ("法律/专业服务", "法律|律师|律所|法务|知识产权|专利"),
    ("科研/事业单位", "政府|事业|研究院|研究所|科研|实验室"),
    ("互联网", "科技|数据|数智|智能|信息"),
)

# Size class patterns for company names.
SIZE_BY_NAME = (
    ("10000人以上", r"10000人以上|10000以上|万人以上|10000\s*以上"),
    ("5000-10000人", r"5000[\s-]*10000人|5000-10000"),
    ("1000-5000人", r"1000[\s-]*5000人|1000-5000|千人"),
    ("500-999人", r"500[\s-]*999人|500-999"),
    ("100-499人", r"100[\s-]*499人|100-499"),
    ("50-99人", r"50[\s-]*99人|少于50人|少于100人|50人以下"),
    ("大型企业", "上市公司|上市|A股|港股|美股|纳斯达克"),
    ("外资企业", "外资|外商|欧美|日企|韩企|德资|法资|500强"),
    ("国有企业", "国企|央企|国有|国资"),
    ("民营企业", "民营|私企"),
    ("初创/成长型", "创业|初创|天使|A轮|B轮|C轮|Pre-IPO"),
)

# Map industry synonyms to their canonical labels.
INDUSTRY_SYNONYMS = {"互联网/IT": "互联网"}

# Short default lists of benefit keywords and stop words.
BENEFIT_WORDS = (
    "五险一金",
    "年终奖",
    "带薪年假",
    "弹性工作",
    "弹性工作不打卡",
    "定期体检",
)
STOP_WORDS = ("福利", "待遇", "薪资", "面议", "优厚", "提供", "公司", "不限")

# Full keyword and stop word lists. Single-character tokens are never counted, so they're omitted.
ALL_BENEFIT_WORDS = """
    五险一金 六险一金 五险二金 补充公积金 公积金12%全额缴纳 补充医疗 补充商业保险 企业年金
    年终奖 年终奖3-6个月 年终奖6-12个月 绩效奖金 项目奖金 股票期权 期权激励
    带薪年假 带薪年假10天起 带薪年假15天 带薪年假20天 带薪病假 试用期全薪
    弹性工作 弹性工作不打卡 远程办公 不加班文化 不加班
    免费三餐 免费早餐 免费午餐 免费下午茶 零食不限量 零食下午茶 水果
    租房补贴 房补 住房补贴 交通补助 通讯补贴 餐补 免费班车
    健身房 免费健身房 年度体检 定期体检 父母体检 年度旅游 海外旅游 团建 月度团建
    Mac办公 MacBookPro 人体工学椅 双屏办公 GPU资源 节日福利 生日福利 结婚礼金 生育礼金
    学习基金 技术分享 顶会报销 出国机会 海外培训 晋升空间 晋升空间大 技术氛围好 扁平管理
    宠物友好 内部购物折扣 安居计划 安居贷款 子女教育基金
""".split()
ALL_STOP_WORDS = """
    不限 薪资 待遇 福利 面议 良好 优厚 丰厚 提供 公司 岗位 要求 以及 年度 保障
    齐全 完善 标准 行业 对应 方面
""".split()
